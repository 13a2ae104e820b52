-- Unfinished tasks whose due day lies before 2025-01-01, with project and owner.
SELECT t.id, t.title, t.status, CAST(epoch_ms(t.due_date) AS DATE) AS due_day,
       CAST(DATE '2025-01-01' - CAST(epoch_ms(t.due_date) AS DATE) AS INTEGER) AS days_overdue,
       t.project_id, p.name AS project_name, p.owner_id, u.name AS owner_name, u.email AS owner_email
FROM tasks t LEFT JOIN projects p ON p.id = t.project_id LEFT JOIN users u ON u.id = p.owner_id
WHERE t.status <> 'done' AND CAST(epoch_ms(t.due_date) AS DATE) < DATE '2025-01-01'
