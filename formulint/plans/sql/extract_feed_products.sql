SELECT products.*
FROM flatten_feed_pages AS products JOIN feed_page_cutoff USING (feed_id, page_no)
WHERE outcome = 'used'
