{{operators/message_entries}},
{{operators/accepted_cells}},
{{operators/typed_records}}
