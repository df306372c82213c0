SELECT * FROM menu_items ANTI JOIN dishes_master USING (dish_id)
