WITH {{operators/message_records}}, {{operators/sent_dimensions}}
SELECT * FROM sent_product
