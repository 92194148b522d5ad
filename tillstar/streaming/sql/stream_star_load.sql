WITH {{operators/message_records}}, {{operators/sent_dimensions}}
{{reports/described_facts}}
