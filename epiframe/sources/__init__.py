"""Readers: landed feed records, the country sheet, landing files and JDBC."""
