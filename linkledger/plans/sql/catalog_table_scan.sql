SELECT * FROM enterprise_data
