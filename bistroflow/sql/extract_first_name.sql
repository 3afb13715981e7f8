-- First word of every contact version's display name (NULL name reads as 'Valued Customer').
SELECT contact_id, version, display_name,
       NULLIF(regexp_extract(coalesce(display_name, 'Valued Customer'), '[^\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', 0), '') AS first_name
FROM (SELECT DISTINCT ON (contact_id, version) contact_id, version, display_name FROM contacts)
