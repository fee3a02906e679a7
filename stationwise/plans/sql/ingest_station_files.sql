WITH @current_files@,
@line_grammar@
SELECT * FROM accepted
