"""Column functions: media suffixes, paths, EXIF dates and text forms."""
