-- uses: chart_of_accounts
WITH RECURSIVE posted AS (
    SELECT a.code_id, a.tenant_id, a.firm_no, a.erp_key, a.parent_key, coalesce(sum(debit), 0) AS debit,
           coalesce(sum(credit), 0) AS credit
    FROM chart_of_accounts a
    LEFT JOIN (SELECT DISTINCT * FROM voucher_lines WHERE voucher_type = 'journal') l
        ON l.tenant_id = a.tenant_id AND l.firm_no = a.firm_no AND l.account_key = a.erp_key
    GROUP BY ALL
), subtree AS (
    SELECT code_id AS top, tenant_id, firm_no, erp_key, debit, credit FROM posted
    UNION
    SELECT top, p.tenant_id, p.firm_no, p.erp_key, p.debit, p.credit
    FROM subtree s JOIN posted p ON p.tenant_id = s.tenant_id AND p.firm_no = s.firm_no AND p.parent_key = s.erp_key
)
SELECT p.code_id, p.tenant_id, p.firm_no, p.erp_key, p.debit AS own_debit, p.credit AS own_credit,
       count(*) AS subtree_size, sum(s.debit) AS total_debit, sum(s.credit) AS total_credit,
       sum(s.debit - s.credit) AS balance
FROM posted p JOIN subtree s ON s.top = p.code_id GROUP BY ALL
