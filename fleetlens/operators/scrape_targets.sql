-- Endpoints each enabled instance may be read from.
SELECT id AS url_id, url, 'ping' AS endpoint FROM urls WHERE enabled
UNION ALL SELECT id, url, 'monitoring' FROM urls WHERE enabled
UNION ALL SELECT id, url, 'datasources' FROM urls WHERE enabled AND length(dashboard_client_id) > 0
UNION ALL SELECT id, url, 'settings' FROM urls WHERE enabled AND access_level > 1
UNION ALL SELECT id, url, 'design_doc' FROM urls WHERE enabled AND access_level > 1
UNION ALL SELECT id, url, 'forms' FROM urls WHERE enabled AND access_level > 1
UNION ALL SELECT id, url, 'users' FROM urls WHERE enabled AND access_level > 2
