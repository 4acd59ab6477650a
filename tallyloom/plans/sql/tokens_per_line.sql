SELECT file, line_no, CAST(pos AS INTEGER) AS pos, toks[pos] AS word FROM (
  SELECT file, line_no, toks, generate_subscripts(toks, 1) AS pos FROM (
    SELECT file, line_no, regexp_extract_all(line, '[^ ' || chr(9) || chr(10) || chr(13) || chr(12) || ']+') AS toks FROM corpus_lines))
