"""Where warehouse tables come from and where they go: Parquet roots,
pipe-delimited chunk files, JDBC databases and replica placement."""
