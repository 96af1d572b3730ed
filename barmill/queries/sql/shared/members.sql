-- The distinct pairs of symbol and sector.
SELECT DISTINCT symbol, sector FROM symbol_sectors WHERE symbol IS NOT NULL AND sector IS NOT NULL
