-- The highest revision of each wire item, unless it is a kill.
FROM (FROM wire_items QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY revision DESC) = 1)
WHERE message_type <> 'kill'
