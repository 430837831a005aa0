WITH grouped AS (
    SELECT tenant_id, service_name,
           if(starts_with(reply_body, '00'), '00', coalesce(nullif(reply_body, ''), 'none')) AS reply_code,
           count(*) AS calls, string_split(last(reply_body ORDER BY called_at, call_id), ' ')[2] AS piece
    FROM (SELECT DISTINCT * FROM connector_calls) WHERE service_name IN ('send_sms', 'check_balance')
    GROUP BY 1, 2, 3
)
SELECT tenant_id, service_name, reply_code,
       CASE WHEN reply_code IN ('00', 'none') THEN NULL
            WHEN service_name = 'send_sms' THEN CASE reply_code
                WHEN '01' THEN 'Mesaj gövdesi hatalı' WHEN '02' THEN 'Mesaj başlığı hatalı'
                WHEN '03' THEN 'Kullanıcı adı veya şifre hatalı' WHEN '04' THEN 'Müşteri tanımlı başlık gönderilemez'
                WHEN '05' THEN 'Mesaj gönderim hatası' WHEN '06' THEN 'Yetersiz bakiye'
                WHEN '07' THEN 'Zaman aşımı hatası' WHEN '08' THEN 'Sistem hatası' WHEN '09' THEN 'Operatör hatası'
                ELSE 'Bilinmeyen hata: ' || reply_code END
            WHEN reply_code = '30' THEN 'Kullanıcı adı veya şifre hatalı' WHEN reply_code = '40' THEN 'Sistem hatası'
            ELSE 'Bakiye sorgulama hatası: ' || reply_code END AS error_label,
       calls,
       CASE WHEN service_name != 'check_balance' OR reply_code != '00' THEN NULL WHEN piece IS NULL THEN 0
            WHEN regexp_full_match(piece, '-?[0-9]*\.?[0-9]*') THEN try_cast(piece AS DOUBLE) END AS last_balance
FROM grouped
