"""Column functions: the HTML element locator, text formats and strict number parsing."""
