"""Where quotes come from: tables, API responses, landed JSON files and the quote service."""
