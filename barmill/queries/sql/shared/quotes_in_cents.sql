-- The feed with its prices rounded half to even on the scaled double.
SELECT *,
       CASE WHEN isfinite(open_px * 100) THEN round_even(open_px * 100, 0) / 100 END AS open,
       CASE WHEN isfinite(high_px * 100) THEN round_even(high_px * 100, 0) / 100 END AS high,
       CASE WHEN isfinite(low_px * 100) THEN round_even(low_px * 100, 0) / 100 END AS low,
       CASE WHEN isfinite(close_px * 100) THEN round_even(close_px * 100, 0) / 100 END AS close
FROM vendor_quotes
