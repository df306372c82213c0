SELECT * EXCLUDE (window_code, menu_dishes) FROM {{ quote_enquiries }}
