"""Reports and analyses, grouped by topic. Each ``.sql`` file holds the equivalent SQL query."""
