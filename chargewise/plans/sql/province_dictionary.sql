SELECT province_code, province_name FROM dictionary
