SELECT nullif(COLUMNS(*), '\N') FROM listings_raw
