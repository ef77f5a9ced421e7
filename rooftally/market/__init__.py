"""Market reports built from the harmonised listings. Medians and quartiles are exact."""
