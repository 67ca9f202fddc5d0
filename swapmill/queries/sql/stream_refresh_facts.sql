-- Holds when no leg arrives in a later batch than a leg that follows it.
SELECT * FROM ${build_swap_facts}
