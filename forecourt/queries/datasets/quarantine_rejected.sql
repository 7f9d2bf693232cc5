FROM @audit_queue
WHERE approval_status = 'rejected'
