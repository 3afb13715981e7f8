-- Session ids shared by more than one contact.
SELECT session_id, count(DISTINCT contact_id) AS contacts, count(*) AS calls,
       list_sort(list(DISTINCT contact_id)) AS contact_ids
FROM completions GROUP BY session_id HAVING count(DISTINCT contact_id) > 1
