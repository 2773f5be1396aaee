"""The catalogue analyses, each a function from typed tables to a DataFrame."""
