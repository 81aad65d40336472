-- The requests of known users.
SELECT * FROM named_requests WHERE login <> '-'
