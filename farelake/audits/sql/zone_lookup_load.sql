SELECT * FROM release_lines
