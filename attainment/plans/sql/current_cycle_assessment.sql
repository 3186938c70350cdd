SELECT * FROM final_rows
