SELECT * FROM extracted
