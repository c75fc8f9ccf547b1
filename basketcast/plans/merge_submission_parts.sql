-- Per key, the labels of the lowest part (smallest text on a tie); null labels as empty text.
SELECT session_type, arg_min(coalesce(labels, ''), (part, coalesce(labels, ''))) AS labels
FROM submission_parts GROUP BY 1
