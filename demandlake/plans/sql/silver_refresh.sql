SELECT * FROM ({{rejection_audit}})
