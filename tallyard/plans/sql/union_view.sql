-- The rows of all listed receipt members.
SELECT * EXCLUDE (member_name)
FROM stored_receipts
WHERE member_name IN (SELECT member_name FROM view_members WHERE view_name = 'stored_receipts')
