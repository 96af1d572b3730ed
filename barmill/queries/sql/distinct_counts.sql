SELECT count(DISTINCT symbol) AS symbols, count(DISTINCT month_start) AS months FROM bar_units
