-- Salted 50/50 split of app users: h('exp1', user_id) mod 2.
SELECT user_id,
  CAST(('0x' || substr(md5('exp1:' || CAST(user_id AS VARCHAR)), 1, 8))::BIGINT % 2 AS INTEGER) AS variant
FROM app_users
