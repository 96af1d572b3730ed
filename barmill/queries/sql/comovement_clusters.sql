WITH RECURSIVE links AS (
    SELECT unnest([symbol_a, symbol_b]) AS here, unnest([symbol_b, symbol_a]) AS there
    FROM peer_pairs
    WHERE correlation >= 0.6
),
reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM stock_prices_raw
    UNION SELECT symbol, there FROM reach JOIN links ON here = reached
)
SELECT symbol, min(reached) AS cluster_symbol, count(*) AS cluster_size FROM reach GROUP BY symbol
