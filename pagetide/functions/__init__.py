"""Column expressions: parsing of dump fields, dates, links and display labels."""
