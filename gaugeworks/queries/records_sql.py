"""DuckDB reference queries for :mod:`gaugeworks.queries.records`."""

_BOOKS_CTE = "books AS (SELECT call_id AS added_by, title, pages FROM book_calls WHERE kind = 'add')"

_WITH_BOOK_STATES = """
WITH RECURSIVE states AS (
    SELECT call_id AS added_by, call_id AS since, kind, title, pages, CAST(0 AS BIGINT) AS changes
    FROM book_calls WHERE kind = 'add'
    UNION ALL
    SELECT added_by, c.call_id, c.kind, c.new_title, c.new_pages, changes + 1
    FROM states s JOIN book_calls c
      ON c.kind IN ('update', 'delete') AND c.title = s.title AND c.pages = s.pages
     AND c.call_id > since
    QUALIFY row_number() OVER (PARTITION BY added_by ORDER BY c.call_id) = 1)"""

LOOKUP_RESULTS = f"""{_WITH_BOOK_STATES},
periods AS (
    SELECT *, lead(since) OVER (PARTITION BY added_by ORDER BY since) AS until FROM states)
SELECT call_id, g.title, added_by, p.pages
FROM book_calls g LEFT JOIN (SELECT * FROM periods WHERE kind <> 'delete') p
  ON p.title = g.title AND since < call_id AND call_id <= coalesce(until, call_id)
WHERE g.kind = 'get' QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY added_by) = 1"""

ACTIVE_BOOKS = f"""{_WITH_BOOK_STATES}
SELECT added_by, title, pages, changes AS times_updated FROM states
QUALIFY changes = max(changes) OVER (PARTITION BY added_by) AND kind <> 'delete'"""

ADDED_BOOKS = "SELECT title, pages FROM book_calls WHERE kind = 'add'"

ADD_CALLS = "SELECT call_id, title, pages FROM book_calls WHERE kind = 'add'"

UPDATED_BOOKS = f"""
WITH {_BOOKS_CTE}
SELECT added_by, CASE WHEN call_id IS NULL THEN b.title ELSE new_title END AS title,
       CASE WHEN call_id IS NULL THEN b.pages ELSE new_pages END AS pages, call_id AS updated_by
FROM books b LEFT JOIN (SELECT * FROM book_calls WHERE kind = 'update') u
  ON u.title = b.title AND u.pages = b.pages
QUALIFY row_number() OVER (PARTITION BY added_by ORDER BY call_id) = 1"""

DELETED_COUNTS = f"""
WITH {_BOOKS_CTE},
deletes AS (
    SELECT *, call_id = min(call_id) OVER (PARTITION BY title, pages) AS is_first
    FROM book_calls WHERE kind = 'delete')
SELECT call_id, count(added_by) FILTER (is_first) AS rows_deleted
FROM deletes LEFT JOIN books USING (title, pages) GROUP BY call_id"""

FIRST_BOOKS = f"""
WITH {_BOOKS_CTE}
SELECT call_id, g.title, added_by, b.pages
FROM book_calls g LEFT JOIN books b USING (title) WHERE kind = 'get'
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY added_by) = 1"""

TITLE_MATCHES = """
SELECT call_id, title, EXISTS (
    SELECT 1 FROM book_calls g WHERE g.kind = 'get' AND g.title <> '' AND contains(a.title, g.title)
) AS matched
FROM book_calls a WHERE kind = 'add'"""
