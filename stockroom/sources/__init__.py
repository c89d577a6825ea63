"""Reading tables and extracts: the table bundle, source extraction and conforming."""
