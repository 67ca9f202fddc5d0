SELECT * FROM ${mark_contracts}
