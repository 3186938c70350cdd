SELECT * FROM current_results
