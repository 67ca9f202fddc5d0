SELECT address, is_contract, if(is_contract, 'Contract', 'EOA') AS flow_source
FROM ${code_verdicts} WHERE address IN (SELECT sender FROM ${swaps})
