FROM @audit_queue
WHERE approval_status IN ('approved', 'updated')
