WITH codes AS (SELECT ('0x' || left(md5(account_id || '~' || entry_id), 4))::INT AS code FROM ledger_entries)
SELECT num_buckets, bucket_no, (SELECT count(*) FROM codes WHERE code % num_buckets = bucket_no) AS row_count,
       total // num_buckets + (bucket_no < total % num_buckets)::INT AS estimated_rows
FROM (SELECT *, unnest(range(num_buckets))::INT AS bucket_no
      FROM (SELECT unnest([1, 4, 7, 16]) AS num_buckets, (SELECT count(*) FROM codes) AS total))
