SELECT DISTINCT post_id, account_id, posted_at, received_at, lang, reply_to, text FROM incoming_posts
