-- Every active tenant's documents, exact repeats once.
SELECT DISTINCT partner_name, doc FROM docs
WHERE partner_name IN (SELECT partner_name FROM tenants WHERE status = 'Active')
