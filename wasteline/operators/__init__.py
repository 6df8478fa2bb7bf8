"""DataFrame -> DataFrame operators: files, headers, ledger, index and summaries."""
