-- Each tick with a finite price above 0, once.
SELECT DISTINCT * FROM price_ticks WHERE isfinite(price) AND price > 0
