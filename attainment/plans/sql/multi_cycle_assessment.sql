SELECT * FROM cycle_final
