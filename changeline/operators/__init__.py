"""DataFrame to DataFrame steps: landing, rollup, reports, the freshness gate, staff records,
documents, the ordered scan and the bot classifier. Each works on batch DataFrames and, where
noted, on streaming ones."""
