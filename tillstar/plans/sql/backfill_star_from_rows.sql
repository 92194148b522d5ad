WITH {{operators/archived_records}}, {{operators/sent_dimensions}}
{{reports/described_facts}}
