-- Compaction keeps every stored candidate row, repeats and nulls included.
SELECT session, candidate, score, source FROM candidate_files
