WITH {{operators/message_records}}, {{operators/sent_dimensions}}
{{plans/merged_customers}}
