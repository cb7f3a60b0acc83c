SELECT count_if(payment_type = 'voucher' AND payment_value = 0) AS zero_value_vouchers FROM s_payments
