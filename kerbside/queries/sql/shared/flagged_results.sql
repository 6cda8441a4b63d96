-- Results with whether their check name blocks in their layer.
SELECT *, EXISTS (
    SELECT 1 FROM dq_rules rule
    WHERE rule.layer = result.layer AND rule.check_name = result.check_name AND rule.blocking
) AS blocks
FROM dq_results result
