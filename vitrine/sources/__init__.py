"""Reading and storing the marketplace exports."""
