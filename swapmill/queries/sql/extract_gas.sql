SELECT * FROM ${stream_match_gas}
