SELECT * EXCLUDE (copy_no) FROM exact_ranked WHERE copy_no = 1
