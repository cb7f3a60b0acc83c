SELECT * FROM s_items
