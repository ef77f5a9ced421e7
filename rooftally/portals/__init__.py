"""Parse portal pages: extract the JSON payload from the HTML and convert its entries to listings."""
