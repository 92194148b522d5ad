-- From `inputs` and `entries`, defines `verdicts` for all inputs and `cells` for accepted ones.
{{operators/verdicts}},
cells AS (SELECT * FROM verdicts WHERE keys IS NOT NULL AND missing_keys = [])
