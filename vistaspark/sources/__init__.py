"""Reading tables and image folders, and writing image files."""
