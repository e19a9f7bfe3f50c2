SELECT account_id,
       array_to_string([
           coalesce(replace(replace(replace(replace(replace(replace(replace(
               field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), chr(8), '\b'), chr(12), '\f'), chr(11), '\v'
           ), '\N')
           FOR field IN [account_id::TEXT, parent_id::TEXT, handle, holder, tier::TEXT, credit_limit::TEXT,
                         opened_on::TEXT, left(is_active::TEXT, 1), note]
       ], chr(9)) AS copy_line
FROM ledger_accounts
