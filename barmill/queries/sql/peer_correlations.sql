SELECT * FROM peer_pairs
