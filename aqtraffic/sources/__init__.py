"""Reading the study's tables and files, and writing its outputs."""
