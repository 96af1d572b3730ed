SELECT quote_id, open, high, low, close FROM quotes_in_cents
